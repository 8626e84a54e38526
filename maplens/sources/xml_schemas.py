"""Declared schemas for the two export dialects and the workflow files.

Schemas are fixed rather than inferred: a lone child becomes a one-element
array, an absent attribute becomes NULL and names such as ``007`` stay
strings.  Only the attributes the jobs read are declared, so the parser
skips everything else.  Attributes carry the ``_`` prefix; element text is
read into ``_text`` because PC uses a real ``VALUE`` attribute.  The schemas
are DDL strings, accepted by ``from_xml`` without a running session.
"""

from __future__ import annotations

# Options for from_xml: keep surrounding white space, and keep malformed
# documents as a corrupt-record string instead of failing the job.
XML_OPTIONS = {
    "valueTag": "_text",
    "attributePrefix": "_",
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}

_PC_TX = """struct<_NAME:string, _TYPE:string,
  TRANSFORMFIELD:array<struct<_NAME:string, _DATATYPE:string, _PRECISION:string, _SCALE:string,
    _PORTTYPE:string, _EXPRESSION:string, _EXPRESSIONTYPE:string, _SORTDIRECTION:string,
    _GROUP:string, _REF_FIELD:string>>,
  TABLEATTRIBUTE:array<struct<_NAME:string, _VALUE:string>>,
  GROUP:array<struct<_NAME:string, _TYPE:string, _EXPRESSION:string>>>"""

PC_DOCUMENT = " ".join(
    f"""
    REPOSITORY array<struct<_NAME:string,
      FOLDER:array<struct<_NAME:string,
        SOURCE:array<struct<_NAME:string, _BUSINESSNAME:string, _DATABASETYPE:string,
          SOURCEFIELD:array<struct<_NAME:string>>>>,
        TRANSFORMATION:array<{_PC_TX}>,
        MAPPING:array<struct<_NAME:string,
          TRANSFORMATION:array<{_PC_TX}>,
          INSTANCE:array<struct<_NAME:string, _TYPE:string, _TRANSFORMATION_NAME:string,
            _TRANSFORMATION_TYPE:string>>,
          CONNECTOR:array<struct<_FROMINSTANCE:string, _FROMINSTANCETYPE:string, _FROMFIELD:string,
            _TOINSTANCE:string, _TOINSTANCETYPE:string, _TOFIELD:string>>>>>>>>,
    _corrupt_record string
    """.split()
)

PC_WORKFLOW_DOCUMENT = " ".join(
    """
    REPOSITORY array<struct<_NAME:string,
      FOLDER:array<struct<_NAME:string,
        WORKFLOW:array<struct<_NAME:string,
          SESSION:array<struct<_NAME:string, _MAPPINGNAME:string,
            SESSIONEXTENSION:array<struct<_SINSTANCENAME:string, _TYPE:string,
              CONNECTIONREFERENCE:array<struct<_CONNECTIONNAME:string,
                _CONNECTIONSUBTYPE:string>>>>>>>>>>>>,
    _corrupt_record string
    """.split()
)

# BDM ids and types come in two spellings; both are declared and coalesced.
_ID = "_id:string, `_imx:id`:string"
_TYPE = "_type:string, `_xsi:type`:string"
_FIELDS = (
    f"array<struct<{_ID}, {_TYPE}, _name:string, _precision:string, _scale:string,"
    " _input:string, _output:string, _expression:string>>"
)
_FEATURES = f"ownedCapabilityTypes:struct<ComplexType:array<struct<features:struct<StructuralFeature:{_FIELDS}>>>>"
_PORT = f"{_ID}, _fromPort:string, _toPorts:string"

_BDM_TX = f"""struct<{_ID}, {_TYPE}, _name:string, _dso:string, _filterCondition:string,
  _joinCondition:string, _joinType:string, _caseSensitive:string,
  _lookupCondition:string, _multipleMatchHandling:string, _returnPort:string,
  _updateDynamicCacheCondition:string, _active:string, _sqlQuery:string,
  _isContinueOnErrorSelected:string, _maxOutRowCount:string, _scope:string,
  _importPackagesSnippet:string, _helperCodeSnippet:string, _onInputRowMethodSnippet:string,
  _onEndOfDataMethodSnippet:string,
  anonymousDso:struct<_name:string, _tableDefinition:string, _tableDefinitions:string,
    _filterCondition:string, _sqlQuery:string,
    defaultConfigs:struct<DSORuntimeConfig:array<struct<_connectInfo:string, _connectionName:string>>>,
    {_FEATURES}>,
  groupByFields:struct<fields:struct<TransformationFieldRef:array<struct<_transformationField:string>>>>,
  sortKeys:struct<fieldRefs:struct<SortKeyFieldRef:array<struct<_direction:string,
    fieldRef:struct<_transformationField:string>>>>>,
  joinerInterfaces:struct<JoinerDataInterface:array<struct<_name:string, joinerFields:struct<JoinerField:{_FIELDS}>>>>,
  routerInterfaces:struct<RouterDataInterface:array<struct<_name:string, _dataCondition:string,
    routerFields:struct<RouterField:{_FIELDS}>>>>,
  unionInterfaces:struct<UnionDataInterface:array<struct<_name:string, unionFields:struct<UnionField:{_FIELDS}>>>>,
  sqlInterfaces:struct<SqlDataInterface:array<struct<_name:string, sqlFields:struct<SqlField:{_FIELDS}>>>>,
  javaInterfaces:struct<JavaDataInterface:array<struct<_name:string, javaFields:struct<JavaField:{_FIELDS}>>>>,
  filterInterface:struct<FilterDataInterface:array<struct<filterFields:struct<FilterField:{_FIELDS}>>>>,
  sequenceGenInterfaces:struct<SequenceDataInterface:array<struct<sequenceGenFields:struct<SequenceField:{_FIELDS}>>>>,
  sorterDataInterface:struct<SorterDataInterface:array<struct<sorterFields:struct<SorterField:{_FIELDS}>>>>,
  expressionInterface:struct<ExpressionDataInterface:array<struct<expressionFields:struct<ExpressionField:{_FIELDS}>>>>,
  aggregatorInterface:struct<AggregatorDataInterface:array<struct<aggregatorFields:struct<AggregatorField:{_FIELDS}>>>>,
  updateStrategyInterface:struct<UpdateStrategyDataInterface:array<struct<
    updateStrategyFields:struct<UpdateStrategyField:{_FIELDS}>>>>>"""

BDM_DOCUMENT = " ".join(
    f"""
    `mapping:Mapping` array<struct<{_ID}, _name:string,
      transformations:struct<AbstractTransformation:array<{_BDM_TX}>>,
      instances:struct<Instance:array<struct<{_ID}, _name:string,
        fromOutlineLinks:struct<OutlineLink:array<struct<_toInstance:string>>>,
        ports:struct<TransformationFieldPort:array<struct<{_PORT}, _transformationField:string,
          children:struct<NestedPort:array<struct<{_PORT}, _structuralFeature:string>>>>>>>>>>>,
    `datasource:FlatByteDataSource` array<struct<{_ID}, _name:string,
      defaultGenerator:struct<{_ID}, {_FEATURES}>,
      defaultReaderConfig:struct<_sourceFileName:string, `_sourceFileDirectory.`:string>,
      defaultWriterConfig:struct<_targetFileName:string, `_targetFileDirectory.`:string>>>,
    _corrupt_record string
    """.split()
)
